"""Restartable batch jobs and their command-line interfaces."""
