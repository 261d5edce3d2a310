"""Generic DataFrame operators, parameterized by column and independent of the CRM and ERP schemas."""
