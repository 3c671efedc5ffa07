"""Reusable DataFrame operators: record transforms, changelogs and keyed scans."""
