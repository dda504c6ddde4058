"""Column expressions shared by every job."""

from wardline.functions.expressions import *
