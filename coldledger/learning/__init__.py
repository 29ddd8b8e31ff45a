"""Models that predict values the rule tables cannot resolve."""
