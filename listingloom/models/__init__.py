"""Models trained on listing records with Spark ML."""
