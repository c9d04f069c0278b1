"""Train, compare, persist and explain loan default models with Spark ML."""
