"""Column expressions shared by the jobs."""

from eventide.functions.columns import *
