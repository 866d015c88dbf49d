"""What every job needs from the cluster: a session, shared storage, size checks and parallel work."""
