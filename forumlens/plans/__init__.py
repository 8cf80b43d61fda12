"""The forum jobs, each a lazy plan over the stored tables."""
