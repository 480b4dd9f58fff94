"""DataFrame -> DataFrame operators the jobs are composed of. None triggers an action."""
