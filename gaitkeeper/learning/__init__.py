"""Models trained on consented readings with Spark ML."""
