"""Daily fuel stock declarations: the fact table for the fuel dimensions."""
