"""Writers for warehouse tables, keyed tables, file layouts and relational databases."""
