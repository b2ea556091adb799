"""Intermediate tables on the cluster's shared storage."""

from loanwise.session import stored

__all__ = ["stored"]
