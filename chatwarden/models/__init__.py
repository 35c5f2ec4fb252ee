"""Models trained on chat traffic, rules and moderator verdicts."""
