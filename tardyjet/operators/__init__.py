"""Pure DataFrame-to-DataFrame operators over flight tables."""
