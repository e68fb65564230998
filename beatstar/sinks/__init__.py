"""Dataset writers and warehouse table loaders."""
