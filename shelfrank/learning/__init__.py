"""Models trained on the event logs or the recommendation store."""
