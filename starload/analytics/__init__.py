"""Reports on addresses, clients, hosts and messages."""
