"""Readers and writers. Paths may use any file system supported by the cluster's Hadoop client."""
