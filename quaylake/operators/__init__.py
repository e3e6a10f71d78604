"""DataFrame -> DataFrame building blocks.  None of them triggers an action."""
