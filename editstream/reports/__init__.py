"""Edit traffic reports, each returned as a lazily evaluated DataFrame over its input tables."""
