"""Incremental (streaming) versions of the booking and leave totals."""

from staffwise.streaming.profile import arrival_profile, refresh_arrival_profile, time_entries_arrival_profile
from staffwise.streaming.refresh import (
    booked_totals,
    bookings_incremental_refresh,
    leave_batches_stream,
    leave_totals,
    refresh_booked_hours,
    refresh_leave_totals,
)

__all__ = [
    "arrival_profile",
    "booked_totals",
    "bookings_incremental_refresh",
    "leave_batches_stream",
    "leave_totals",
    "refresh_arrival_profile",
    "refresh_booked_hours",
    "refresh_leave_totals",
    "time_entries_arrival_profile",
]
