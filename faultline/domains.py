"""Allowed values of the categorical and bounded columns, as the source system defines them."""

from __future__ import annotations

# Customer and engineer regions of the United Kingdom.
REGIONS = ("London", "South East", "South West", "Midlands", "North West", "North East", "Scotland", "Wales")
# Order types, order statuses and SLA targets in days.
ORDER_TYPES = ("New Connection", "Repair", "Upgrade")
ORDER_STATUSES = ("Completed", "Pending", "Cancelled")
SLA_TARGET_DAYS = (1, 2, 3, 5, 7)
# Fault types of a ticket.
FAULT_TYPES = ("Line Fault", "No Dial Tone", "Slow Speed", "Intermittent Connection", "No Broadband Signal")
# Visit statuses, appointment slots and visit outcomes.
VISIT_STATUSES = ("Completed", "Missed", "Rescheduled", "Cancelled")
APPOINTMENT_SLOTS = ("AM", "PM", "All Day")
VISIT_OUTCOMES = ("Fixed", "Parts Needed", "Customer No Show", "Access Issue")
# Customer types and engineer teams.
CUSTOMER_TYPES = ("Residential", "Business")
TEAMS = ("Provisioning", "Repair", "Field Ops")

# Inclusive numeric ranges.
EXPERIENCE_YEARS = (1, 20)
COMPLETION_DAYS = (1, 12)
RESOLUTION_HOURS = (1.0, 72.0)
TRAVEL_MINUTES = (5, 90)

# Each checked column with its domain: a tuple of allowed values, or a (low, high) range.
CHECKED_COLUMNS: dict[str, dict[str, tuple]] = {
    "dim_customers": {"region": REGIONS, "customer_type": CUSTOMER_TYPES},
    "dim_engineers": {"region": REGIONS, "team": TEAMS, "experience_years": ("range", *EXPERIENCE_YEARS)},
    "dim_exchanges": {"region": REGIONS},
    "fact_orders": {
        "order_type": ORDER_TYPES,
        "status": ORDER_STATUSES,
        "sla_target_days": SLA_TARGET_DAYS,
        "actual_completion_days": ("range", *COMPLETION_DAYS),
    },
    "fact_fault_tickets": {"fault_type": FAULT_TYPES, "resolution_time_hours": ("range", *RESOLUTION_HOURS)},
    "fact_engineer_visits": {
        "visit_status": VISIT_STATUSES,
        "appointment_slot": APPOINTMENT_SLOTS,
        "travel_time_minutes": ("range", *TRAVEL_MINUTES),
        "visit_outcome": VISIT_OUTCOMES,
    },
}
