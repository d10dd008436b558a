"""Reports for sellers and analysts on upgrades, shops and sales."""
