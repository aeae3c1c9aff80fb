"""Models that are fitted on earlier edits and applied to later ones."""
