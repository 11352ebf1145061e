"""Models trained on dealer history: segments, nearest peers, rates and quartiles."""
