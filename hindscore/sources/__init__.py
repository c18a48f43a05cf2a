"""Readers for landed input data and stores for job output."""
