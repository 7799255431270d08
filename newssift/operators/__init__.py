"""DataFrame-to-DataFrame transformations. They write only to the shared workspace."""
