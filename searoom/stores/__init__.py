"""Persistent tables with incremental batch updates that can resume after an interruption."""
