"""Input readers, and output writers that prevent partial results if a job is interrupted."""
