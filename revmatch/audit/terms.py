"""Constants and type aliases shared by the audit modules."""

from collections.abc import Sequence

# Verification statuses of a finding.
CONFIRMED = "confirmed"
REVISED = "revised"
RETRACTED = "retracted"
UNVERIFIED = "unverified"

UNTITLED = "Untitled"

# An audit verifies its first five findings and shows the auditor up to 20 evidence rows for each.
MAX_FINDINGS = 5
MAX_EVIDENCE_ROWS = 20

# Tags to filter decisions by. None selects all decisions, including untagged ones.
Tags = Sequence[str] | None

# Decisions with these tags affect how revenue is modelled, so the auditor needs them as context.
DECISION_TAGS = ("MODEL", "AUDIT", "INFRA")
