"""DataFrame-to-DataFrame jobs over the machine-health tables."""
