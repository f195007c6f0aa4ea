"""User graphs built from shared devices and invitations."""
