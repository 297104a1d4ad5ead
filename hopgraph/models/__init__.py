"""Models trained on the graph and the message log."""
