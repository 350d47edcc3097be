"""Five dimensions built from the fuel market's registers, each published to a primary and a staging database."""
