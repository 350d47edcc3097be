"""Entity resolution for companies and plants, and relationships between companies."""
