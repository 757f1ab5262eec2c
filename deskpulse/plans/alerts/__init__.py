"""Playbook alerts, each listing the site-days that require action."""
