SELECT * FROM ${order_figures}
