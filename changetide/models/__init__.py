"""Models trained on the change history, each with evaluation metrics."""
