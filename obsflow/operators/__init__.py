"""DataFrame-to-DataFrame transforms.  They work on tables and streams alike."""
