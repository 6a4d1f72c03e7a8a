"""Storage for results and state: scratch space, versioned outputs and workbook exports."""
