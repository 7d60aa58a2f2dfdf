"""Customer spend and repeat purchase analysis."""
