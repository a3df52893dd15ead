"""Models fitted on the cleaned sales data. Every model is deterministic across reruns."""
