"""Inspecting physical plans: pushed filters, pruned scans, join strategies."""
