"""Multi-step pipelines that write to a warehouse."""
