"""Support case analytics beyond the standard reports."""
