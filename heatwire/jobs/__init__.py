"""Deployable jobs. Each takes input, output and checkpoint locations and connects a source to a sink."""
