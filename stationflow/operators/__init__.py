"""DataFrame-to-DataFrame operators over records, observations and stations."""
