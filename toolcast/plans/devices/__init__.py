"""Jobs for devices in the field: sales leads, software updates, serial numbers and ownership."""
