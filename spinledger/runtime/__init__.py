"""What jobs need from the cluster: a session, folders and scratch space."""
