"""Models fitted with Spark ML on study relations."""
