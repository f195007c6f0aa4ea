"""User behaviour analytics: activity, sessions, funnels and paths."""
