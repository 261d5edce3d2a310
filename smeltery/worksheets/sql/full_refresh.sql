FROM crm_sales_details
