"""Retail star-schema warehouse: five dimension tables and two fact tables, with their loads, audits and reports."""
