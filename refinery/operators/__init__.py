"""DataFrame -> DataFrame operators of the refinement pipeline."""
