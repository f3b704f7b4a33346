"""Batch analytics on typed change events: editor activity, page history and category membership."""
