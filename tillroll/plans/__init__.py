"""The jobs, one module per subject area; each job takes (spark, folder of input tables)."""
