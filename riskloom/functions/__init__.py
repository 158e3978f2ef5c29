"""Column expressions and naming rules; nothing here triggers a Spark job."""
