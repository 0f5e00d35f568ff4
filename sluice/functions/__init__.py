"""Column expressions shared by the operators. All run inside the JVM."""

from .format import sensor_line, utc_millis_text
from .text import java_split
from .time import aligned_start

__all__ = [
    "aligned_start",
    "java_split",
    "sensor_line",
    "utc_millis_text",
]
