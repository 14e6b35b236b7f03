"""Dashboard reports on production, weather and the machine fleet."""
