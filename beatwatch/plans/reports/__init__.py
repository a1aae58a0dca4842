"""Reports on crime volumes, arrest rates and calendar trends."""
