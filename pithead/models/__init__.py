"""Statistical and machine learning models of production and machine behaviour."""
