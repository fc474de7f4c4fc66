"""Study specification and execution, plus a preset for the running and kidney-risk study."""
