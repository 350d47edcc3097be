"""Power plants: the plant profile, its source technical sheets, and capacity reports."""
