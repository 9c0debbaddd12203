"""The analytics jobs. Each takes (spark, root) — root is the folder holding
the input tables — and returns the job's result DataFrame."""
