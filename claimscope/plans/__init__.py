"""Binding of the operators to the claims feeds: the model, the named jobs and the full build."""
