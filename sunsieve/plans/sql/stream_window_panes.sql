WITH slotted AS ${_slotted_readings}
FROM ${_panes}
