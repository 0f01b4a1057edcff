"""Models of deposit calls and campaign performance."""
