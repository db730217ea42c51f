"""Extract tables, columns, dependencies and build results from the JSON documents of modelling projects.

IDs are scoped to a project, so every DataFrame includes `project_id`.
"""
