"""Readers and writers. Paths can use any file system supported by the cluster's Hadoop client."""
